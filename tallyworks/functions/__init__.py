"""Column expressions shared by the jobs. All but the stemmer run inside the JVM."""
