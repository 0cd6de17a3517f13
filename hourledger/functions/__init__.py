"""Column expressions for money, keys, names and times. All of them run inside the JVM."""
