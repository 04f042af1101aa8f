"""cadence: customer event analytics on Spark.

Raw product events, model usage, payment webhooks and sign-ups are shaped into
uniform activity streams, anonymous activity is attributed to known customers
through identity windows, and temporal joins answer conversion, attribution and
retention questions.  Everything is a composable ``DataFrame -> DataFrame``
function so that Spark plans and runs it at any scale.

Subpackages:

* ``sources``   - declared-schema readers, typed loaders, landed files, sinks
* ``functions`` - ``Column`` helpers: keys, math, URLs, regex, calendar, JSON
* ``operators`` - staging, ordered sequences, identity, temporal joins,
                  reshaping, series and calendars, data checks, incremental upserts
* ``plans``     - named jobs that read a folder of raw tables and return a result
* ``streaming`` - Structured Streaming jobs for continuous loading
"""

__version__ = "0.1.0"
