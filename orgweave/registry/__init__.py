"""Registry business logic, implemented as DataFrame transformations."""
