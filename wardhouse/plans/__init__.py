"""Load plans that build the star schema from the source and keep it up to date.

Each module has up to three layers. Transformations take and return DataFrames. Steps write the
results to a warehouse draft. Jobs take ``(spark, source, warehouse_dir)``, run steps, publish the
draft, and return what they wrote.
"""
