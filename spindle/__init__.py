"""spindle: analytics jobs on Spark DataFrames.

Sub-packages:

* ``sources``   - table readers with declared schemas, file readers, sinks
* ``functions`` - column expressions (cleaning, dates, text, hashing)
* ``operators`` - reusable DataFrame -> DataFrame operators
* ``plans``     - end-to-end jobs for each data domain
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
