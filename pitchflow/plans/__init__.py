"""Jobs: each takes a SparkSession and the folder holding the tables and returns its result.

These compose the sources and operators into the reports a data team runs, reading whole
tables. Jobs that must leave tables behind (quarantines, merged dimensions) write them under
the session's shared checkpoint folder and return what they wrote.
"""
