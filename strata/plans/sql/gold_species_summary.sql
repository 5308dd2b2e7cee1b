WITH {{silver}}
{{summary}}
