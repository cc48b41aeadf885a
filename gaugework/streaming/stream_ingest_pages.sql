-- needs: ingest_reading_pages
SELECT * FROM ingest_reading_pages
