['nivel_educativo_madre', 'nivel_educativo_padre', 'profesion_certificador']
