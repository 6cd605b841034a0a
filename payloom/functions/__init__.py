"""Column expressions for money, time, accounts and names. All run inside the JVM."""
