"""Column expressions: text normalisation, tokens, bigrams, integer fragments,
path segments and reproducible per-row uniforms.  All are native Spark
expressions, so they run in the JVM next to the data."""
