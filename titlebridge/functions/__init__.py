"""Column expressions for titles, text analysis and SQL dumps. All but Unicode normalization run inside the JVM."""
