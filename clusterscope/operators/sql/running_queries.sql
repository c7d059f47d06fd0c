-- Statements reported as running, exact copies once.
SELECT DISTINCT * FROM recents WHERE status = 'Running'
