"""Jobs that read, compute and write: batch cleaning, profiles, marts, warehouse, live ingest."""
