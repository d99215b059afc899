"""Rows of a DataFrame as dictionaries, for comparing in tests."""


def rows_of(df):
    return [r.asDict() for r in df.collect()]
