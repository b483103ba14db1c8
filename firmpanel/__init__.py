"""firmpanel: firm-level panel data from business-register snapshots and financial statements.

The package turns monthly register deliveries (zipped or tabular XML members) into a typed monthly
registry dataset, audits and removes duplicate firm-months, rolls monthly rows up to one row per
firm and year, and cuts yearly financial statements down to an analysis cohort. Every operator is
a function from Spark DataFrames to a Spark DataFrame; jobs that write take their paths as
arguments.

Subpackages:

- ``sources``: reading tables, register members and ZIP archives.
- ``functions``: column expressions shared by the operators (dates, modes, ratios, cohort rule).
- ``operators``: the DataFrame -> DataFrame transformations.
- ``plans``: whole jobs that read, transform and write datasets.
- ``streaming``: Structured Streaming versions of the ingest and the firm-year roll-up.
"""

__version__ = "0.1.0"


def _ship_to_python_workers() -> None:
    """Send this package's functions to Python workers by value, so executors need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_to_python_workers()
