SELECT file_name, modification_date, source_zip, flux_type, content
FROM feed_documents
WHERE file_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modification_date DESC, source_zip DESC) = 1
