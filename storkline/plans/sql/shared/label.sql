nullif({{name $1}}, '')
