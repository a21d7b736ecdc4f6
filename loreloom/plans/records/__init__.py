"""Generate documents from structured records: tracker issues, write-ups, reviews and blog drafts."""
