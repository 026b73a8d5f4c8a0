"""Column expressions shared by the loaders and the analyses. All run in the JVM except CSV text splitting."""
