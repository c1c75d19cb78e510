-- The streamed history holds exactly the landed case rows.
SELECT * FROM case_records
