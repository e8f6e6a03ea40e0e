"""Column expressions built only from native Spark functions, so they run entirely in the JVM."""
