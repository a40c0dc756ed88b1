-- The open invoices that fell due before the run date.
SELECT * FROM invoice WHERE lower(rtrim(status, ' ')) = 'open' AND due_ts < {{run_date}}
