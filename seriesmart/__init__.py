"""seriesmart: monthly time series from unlike sources, turned into comparable, audited marts on Spark.

The library reads wide search-interest exports, long labour-market observations and decoded
spreadsheet cells, reshapes them into long monthly tables, puts separately normalised export
groups on one scale through a shared anchor series, splices overlapping releases by their
trusted periods, builds monthly, yearly and wide marts, and audits every layer. Every step is a
DataFrame transformation that Spark plans and distributes; see ``seriesmart.plans`` for the
end-to-end jobs.
"""

__version__ = "0.1.0"
