-- Urls whose latest fetch did not return status 200.
SELECT url AS failed_url, http_status, error FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM catalog_xml
) WHERE rn = 1 AND (http_status IS NULL OR http_status <> 200)
