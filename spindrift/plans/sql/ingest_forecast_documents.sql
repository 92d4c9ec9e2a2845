-- uses: document_hours
SELECT *, strftime(pulled_at, '%Y%m%dT%H%M%SZ') AS pull_stamp FROM document_hours
