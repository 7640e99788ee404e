"""DataFrame -> DataFrame operators that make up the model chain and its reports."""
