"""meridian: order, customer and model data work as Spark jobs.

Raw order files and database snapshots are refined through bronze, silver and
gold layers into a star schema with a windowed sales fact; customer, loan and
housing data become keyed feature tables on which MLlib models are trained,
compared, saved by version and used for batch, SQL and streaming scoring.
"""
