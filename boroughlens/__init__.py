"""boroughlens: city open-data analytics on Spark.

Raw police complaints, 311 service requests, transit alert feeds, census tract
surveys, a tract-to-neighbourhood crosswalk, news feeds and risk-calculator
scenarios go in.  Out come cleaned and deduplicated facts, dashboard
aggregates, a borough "avoidability" index, hourly crime-risk features,
MLlib models and scored scenario tables.  Every transform is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions.

Layout:

* ``sources``   - scans of landed raw data, lenient typing, table writers
* ``functions`` - column expressions and fixed lookups shared by operators
* ``operators`` - silver cleaning, gold marts, reports, scores, features, ML
* ``streaming`` - Structured Streaming jobs over arriving 311 files
* ``plans``     - runnable jobs that read a folder of raw tables and compose
                  the operators, one function per published query
"""

__version__ = "0.1.0"
