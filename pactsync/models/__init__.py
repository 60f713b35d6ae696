"""Machine learning jobs. They only produce suggestions and never write to the contract table."""
