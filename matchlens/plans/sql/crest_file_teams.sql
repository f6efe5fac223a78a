SELECT path, url_decode(replace(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.png$', ''), '+', '%2B')) AS name
FROM crest_files
