"""Column expressions used by the jobs: text clean-up, JSON body fields, ids and vectors."""
