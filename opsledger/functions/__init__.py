"""Column expressions shared by the jobs (all evaluated inside the JVM unless noted)."""
