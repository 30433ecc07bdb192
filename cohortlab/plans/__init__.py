"""The study's jobs: each reads the raw tables of a folder and returns one result table."""
