-- The raw sales without header lines, with empty text as null and the listing that each row belongs to.
SELECT row_id, file_no, nullif(COLUMNS(* EXCLUDE (row_id, file_no)), '') AS '\0',
    CASE WHEN contains(link, '-') THEN link[strpos(link, '-') + 1:] END AS listing_path
FROM raw_sales WHERE link <> 'link'
