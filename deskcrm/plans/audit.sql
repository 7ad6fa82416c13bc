-- Distinct audit headers of all audits (no watermark).
SELECT DISTINCT id, ticket_id, created_at, author_id FROM ticket_audits
