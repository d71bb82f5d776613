"""DataFrame -> DataFrame operators for daily panels.

Modules:

* ``profile``    shapes, column profiles, null counts, duplicates, summaries, value counts
* ``quality``    rule checks, key agreement between tables, schema checks
* ``clean``      fills, date parsing, category levels, labels
* ``join``       attribute enrichment, join audits, alignment to a fixed list of levels
* ``stats``      group statistics, effects, histograms, box plots, correlations
* ``timeseries`` date spans, continuity and gaps, daily totals, rolling means, gap-free panels
* ``versions``   latest version per key and upserts of newer versions
* ``ranking``    positions, running totals and exact quantiles over sorted ranges
* ``rows``       previews, latest rows of one entity, repeatable samples
"""
