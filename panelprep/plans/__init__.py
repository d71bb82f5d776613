"""Jobs over the retail store panel, one function per report or table.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the panel tables as Parquet
(``store_days``, ``horizon_days``, ``store_meta``, ``feed_lines``), and returns a lazy DataFrame.
Jobs that must write (exports, deduplicated history, feed loads) write below the session's
shared checkpoint folder and return the table they wrote.

Modules:

* ``checks``   input checks: shapes, columns, nulls, duplicates, key agreement, schemas
* ``gaps``     date continuity, missing days, gap reports, gap-free panels
* ``explore``  distributions, correlations, trends and weekday, promotion and holiday effects
* ``prepare``  fills, null audits, join audits and the two CSV exports
* ``history``  latest history, feed parsing and quarantine, upserts
* ``forecast`` baseline daily sales forecast for the horizon
"""
