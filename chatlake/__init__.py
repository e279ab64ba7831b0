"""chatlake: analytics over chat-message archives on Apache Spark.

Modules: ``model`` (schemas and the ``Archive`` bundle), ``functions``
(column expressions), ``operators`` (DataFrame operators), ``plans``
(skew-safe ordering and end-to-end pipelines), ``sources`` and ``sinks``
(reading archives, writing stores and exports), ``streaming`` (Structured
Streaming jobs) and ``jobs`` (one ready-to-run job per query).
"""
