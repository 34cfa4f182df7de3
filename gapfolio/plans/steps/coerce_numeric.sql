-- uses: white_space
WITH figures AS (
    SELECT line_no, unnest(['h_index', 'i10_index', 'works_count', 'total_citations']) AS figure,
           unnest([h_index, i10_index, works_count, total_citations]) AS typed
    FROM roster
), parsed AS (
    SELECT *, try_cast(regexp_extract(trim(typed, (FROM white_space)),
          '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS n
    FROM figures
)
SELECT line_no, figure, typed, CASE WHEN isfinite(n) THEN n ELSE 0 END AS number FROM parsed
