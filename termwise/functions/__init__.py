"""Column expressions evaluated inside the JVM: tokenizing raw bytes,
English Snowball stemming and time-zone-independent calendar helpers."""
