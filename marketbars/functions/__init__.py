"""Expression helpers. All use built-in Spark functions and run in the JVM.

The helpers take a column name or SQL expression string. Most return a Column. Those that decoders nest deeply return
a SQL string instead, which Spark parses in one call, whereas the Column API needs a JVM round trip per node.
"""
