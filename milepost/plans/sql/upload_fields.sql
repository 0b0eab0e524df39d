-- Each uploaded line split at its commas; a header also without its byte order mark, in lower case.
WITH bare AS (
  SELECT upload_id, line_no, regexp_replace(line_text, '\r\z', '') AS line FROM upload_lines
)
SELECT upload_id, line_no,
       string_split(
         CASE WHEN line_no = 1
              THEN translate(regexp_replace(line, '^\x{FEFF}', ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
              ELSE line END,
         ',') AS fields
FROM bare
