"""quayside: Spark-native jobs for vessel surveillance, flight delays, air quality and word counts.

The package is organised by role:

* ``sources``   - readers and writers: text line folders, line tables, topics, sinks.
* ``functions`` - column expressions shared by the operators (text, geodesy, six-bit AIS, number text).
* ``operators`` - ``DataFrame -> DataFrame`` transformations, usable on batch and streaming input.
* ``streaming`` - Structured Streaming jobs: stateful counts, running means, branch sinks.
* ``plans``     - whole jobs over a folder of tables, each a function of ``(spark, folder)``.
"""

__version__ = "0.1.0"
