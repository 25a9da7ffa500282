SELECT line_id, file_name, line
FROM conn_lines
WHERE CAST(strptime(regexp_extract(file_name, '(\d{4}/\d{2}/\d{2})', 1), '%Y/%m/%d') AS DATE)
      BETWEEN DATE '2024-03-07' AND DATE '2024-03-09'
