SELECT * FROM projects WHERE status <> 'Не выгружать'
