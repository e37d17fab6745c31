"""Jobs and queries over the raw input tables.

* ``connections``: connection-log lines (network records with a label).
* ``connection_models``: attack detectors trained on connection records.
* ``claims``: insurance claim CSV lines, dictionaries and a loss model.
* ``corpus``: a labelled message corpus, word rankings and text features.
* ``text_models``: topic classifiers over corpus lines.
* ``integers``: integers embedded in delimited text.

Each query is a function ``(spark, data_dir) -> DataFrame`` reading the
tables it needs from ``data_dir``.  Where SQL can state the result, a
DuckDB reference query sits next to it as a module constant.
"""
