"""tallyflow: DataFrame jobs for operational records, event streams and text.

Every job is a plain function from DataFrames (or from a data folder) to a lazy
DataFrame, built from Spark's own expressions so that Catalyst plans, prunes and
pushes it down. The subpackages are:

* ``sources``   - table readers and report writers (CSV reports, single-file
                  merges, quarantine tables).
* ``functions`` - column expressions: parsing, normalising, tokenising, code maps.
* ``operators`` - reusable DataFrame operators: two-level shares, weighted means,
                  range joins by street side, densified pivots, running peaks,
                  exact splits and user-function runners.
* ``plans``     - the end-to-end jobs, one module per data domain.
* ``streaming`` - Structured Streaming forms of the one-pass jobs.

``python -m tallyflow JOB DATA_DIR OUT_DIR`` runs any job and writes its result.
"""

__version__ = "0.1.0"
