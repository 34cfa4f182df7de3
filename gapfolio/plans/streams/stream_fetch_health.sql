-- uses: good_pages
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests, count(is_good) AS good,
       count(*) FILTER (http_status = 200) - good AS broken,
       count(*) FILTER (http_status IN (429, 500, 502, 503, 504)) AS retryable,
       requests - good - broken - retryable AS refused, count(DISTINCT author_id) AS authors,
       (requests - good) / requests AS failure_rate
FROM result_pages LEFT JOIN (SELECT page_id, true AS is_good FROM good_pages) USING (page_id) GROUP BY hour_start
