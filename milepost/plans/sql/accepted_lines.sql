-- The data lines of accepted uploads, split into fields.
SELECT dataset, upload_id, line_no, fields
FROM $upload_fields JOIN $upload_check USING (upload_id)
WHERE status = 'accepted' AND line_no > 1
