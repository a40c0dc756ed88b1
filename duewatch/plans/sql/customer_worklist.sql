-- The customer's worklist.
SELECT * EXCLUDE (owner, is_placeholder) FROM {{worklists}} WHERE owner = 'Customer'
