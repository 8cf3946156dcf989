"""Structured Streaming jobs that update warehouse tables as data arrives.

No job uses a watermark, because rows can arrive months late and must still be processed. Each
``start_*`` function takes streaming DataFrames and a warehouse, and returns the running query.
The corresponding ``stream_*`` job reads Parquet files from ``<landing_dir>/<table>`` and returns
its target table. Without a trigger interval (``every``), it stops after processing the available
data and resumes from that point on the next run.
"""
