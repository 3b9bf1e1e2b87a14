"""The jobs: profiles, blend, evaluation, cell jobs, fares, publishing, reports and monitoring."""
