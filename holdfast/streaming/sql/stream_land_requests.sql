SELECT DISTINCT seq, statement_id, target, op, issued_at::DATE AS issued_on
FROM change_requests
