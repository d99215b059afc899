-- uses: box_score
-- Seasons of the gold rows, numbered from 1 newest first.
SELECT season, row_number() OVER (ORDER BY season DESC) AS position
FROM (SELECT DISTINCT season FROM box_score WHERE season IS NOT NULL)
