"""riverbend: word counting, changelogs, file formats and a distributed linear SVM on Spark.

The package is organised by role:

* ``functions`` -- column expressions (tokenizer, number parsing, vector arithmetic);
* ``sources``   -- readers and writers (delimited word files, LibSVM, CSV, a custom stream source);
* ``operators`` -- DataFrame-in, DataFrame-out operators (changelogs, running totals, windows, vectors);
* ``streaming`` -- Structured Streaming jobs, stateful functions and idempotent sinks;
* ``ml``        -- the blocked dual coordinate ascent SVM and the other learners;
* ``plans``     -- end-to-end jobs that read a folder of tables and return a result DataFrame.
"""

__version__ = "0.1.0"
