"""Pipeline jobs: each reads its inputs, runs a chain of operators and publishes the outputs."""
