"""Batch jobs, each a function of DataFrames:

* ``cleaning``  the daily cleaner, the feed flattener and the clean-topic codec;
* ``reports``   the reports over the clean daily table;
* ``quality``   data-quality checks: raw profiles, dropped rows, duplicates, feed
  coverage, repeated polls, landing audit and reading lateness;
* ``sql``       expected-result SQL for the jobs, used by the test suite."""
