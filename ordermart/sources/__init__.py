"""Reading and writing warehouse tables, JDBC exchange and order generators."""
