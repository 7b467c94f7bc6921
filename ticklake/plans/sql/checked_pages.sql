-- Every page of historical candles with its arrays, or the problem that makes it unusable.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc, doc -> '$[*]' AS arrays,
    CASE WHEN (http_status BETWEEN 200 AND 299) IS NOT TRUE THEN 'failed'
         WHEN json_type(doc) IS DISTINCT FROM 'ARRAY'
             OR NOT list_has_all(['ARRAY'], json_type(doc, '$[*]')) THEN 'unreadable' END AS problem
FROM kline_pages
