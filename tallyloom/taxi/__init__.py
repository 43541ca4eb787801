"""Trip and revenue reports over monthly taxi trip files."""
