"""Structured Streaming jobs over the store panel.

* ``daily_totals``   running sales totals per trading day, late rows of any age included
* ``latest_history`` streaming upsert: latest version per store and day
* ``feed_load``      parse, validate and quarantine CSV delivery lines as they arrive
* ``watermarked``    daily totals that close each day after a lateness limit

Running totals live in the streaming checkpoint, latest versions in their table; sinks write one folder per micro-batch id, overwritten
when Spark replays a batch after a failure, so a restart neither loses nor double-counts a row.
"""
