"""Reading landed feeds and stored tables, fetching payloads and JDBC reads."""
