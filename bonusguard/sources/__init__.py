"""Input schemas, typed table access, warehouse import and report table writers."""
