-- Every store version after both runs (appended to stores_history.sql).
SELECT * FROM stores_history
