"""DataFrame-to-DataFrame jobs: standardisation, invoice ingest, journeys and the master table,
marts, data-quality checks, contacts and backfill, the lead revision merge, and exact ranking."""
