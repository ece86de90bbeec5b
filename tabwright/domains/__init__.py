"""Column roles, validation rules and file layouts for the patient, wine and purchase datasets."""
