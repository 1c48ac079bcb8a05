"""cohortlens: profiling, rule checks and cohort rates for tabular records on Spark.

Every operator is a lazy DataFrame transformation built from Spark's own expressions,
so Catalyst prunes columns, pushes filters into the scan and plans partial aggregation.
The exam preset in :mod:`cohortlens.presets` holds the labels, bands and rules of the
cardiovascular risk-factor records; the operators accept any other preset.
"""

__version__ = "0.1.0"
