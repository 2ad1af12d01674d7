"""tomeflow: a book-shop catalogue warehouse built as Spark DataFrame jobs.

Raw product pages, scraped field texts, CSV/JSON snapshots and a landing
stream become clean staging records; those load incrementally into a star
schema (six insert-only dimensions and one fact), from which monthly sales
marts, rankings, catalogue search, data-quality checks and BI extracts are
computed.

Subpackages:
    functions  -- reusable column expressions (text, keys, seeded draws, prices)
    sources    -- readers and writers (Parquet tables, CSV, JSON, JDBC, HTML pages)
    operators  -- DataFrame -> DataFrame jobs (extraction, cleaning, warehouse,
                  marts, reports, design tables, quality checks)
    plans      -- end-to-end jobs that own I/O, each a function of (spark, data_dir)
    streaming  -- Structured Streaming ingestion of the landing stream
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
